-- uses: log_trades
SELECT * EXCLUDE (log) FROM log_trades WHERE log = 'topic'
