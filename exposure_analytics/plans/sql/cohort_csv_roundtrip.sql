-- The cohort extract's text columns, as their CSV export must read back.
SELECT guid, pp_num, log_id, has_data_links, data_links, why_no_data, log_value
FROM ({{cohort_extract}}) ce
