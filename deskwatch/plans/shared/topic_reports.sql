-- uses: log_reports
SELECT * EXCLUDE (log) FROM log_reports WHERE log = 'topic'
