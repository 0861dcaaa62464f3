-- uses: check_each_dataset
SELECT * FROM check_each_dataset WHERE dataset = 'bronze_yellow'
