SELECT * FROM staged_logs
