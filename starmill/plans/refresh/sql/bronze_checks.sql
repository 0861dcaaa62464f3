-- uses: feed_checks
SELECT * FROM feed_checks WHERE dataset LIKE 'bronze%'
