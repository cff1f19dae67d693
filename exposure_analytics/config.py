"""Study settings.

Every date, code and list the analysis depends on lives here, in one frozen
object, so a run is reproducible from its config alone.  The periods are kept
as separate settings because they differ on purpose: the cohort window opens at
the experiment launch instant, the identity crosswalk was pulled over a
slightly different span, and the change history is cut at the moment it was
exported.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class StudyConfig:
    # Experiment launch; also the first instant of the publication cohort and
    # the cutover between the pre-experiment and during-experiment periods.
    cohort_start: str = "2020-06-04 14:42:50.148795"
    # Last publication instant of the cohort (inclusive).
    cohort_end: str = "2020-06-25 14:42:50.148795"
    # Submission comparison period (both ends inclusive); cut at cohort_start.
    submission_start: str = "2020-04-30 20:37:53.449468"
    submission_end: str = "2020-07-09 14:42:50.148795"
    # Span over which signed-in accounts were linked to cookie visitors.
    crosswalk_start: str = "2020-06-04 15:47:38"
    crosswalk_end: str = "2020-07-09 14:19:00"
    # Change-log rows at or after this instant are ignored by the history.
    history_cutoff: str = "2020-07-09 15:47:38"
    # Length of each item's observation period after publication, in days.
    horizon_days: int = 14
    # Providers left out of every report, and the spam code that removes items.
    excluded_providers: tuple[int, ...] = (7,)
    spam_code: int = 2
    # Content types of the public-id table.
    item_content_type: int = 47
    account_content_type: int = 18
    # Participants removed from the analysis table by hand (e.g. study staff).
    deny_participants: tuple[str, ...] = ()
    # Change-log actions that carry the data statement and the conflict answer.
    statement_action: str = "has_data_links_updated"
    coi_action: str = "has_coi_updated"
    # Event kinds that count as reading activity.
    event_kinds: tuple[str, ...] = ("view", "download")
    extra: dict = field(default_factory=dict, compare=False, hash=False)


DEFAULT = StudyConfig()


def ts_literal(text: str) -> str:
    """SQL literal for a UTC instant, independent of the session time zone."""
    return f"TIMESTAMP'{text}+00:00'"
