-- uses: stack_feeds
SELECT * FROM stack_feeds
