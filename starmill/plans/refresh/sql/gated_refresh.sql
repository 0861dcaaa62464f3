-- uses: refresh_runs
SELECT * EXCLUDE (run) FROM refresh_runs WHERE run = 1
