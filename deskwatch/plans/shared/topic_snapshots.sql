-- uses: log_snapshots
SELECT * EXCLUDE (log) FROM log_snapshots WHERE log = 'topic'
