-- uses: priced_rows
SELECT fare_amount, cents[1] AS cents, units[1] AS whole FROM priced_rows WHERE dataset = 'bronze_yellow'
