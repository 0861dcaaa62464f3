-- uses: kpi_daily
SELECT today.taxi, today.full_date, today.revenue,
       (sum(other.revenue) FILTER (other.full_date >= date_trunc('month', today.full_date)))::DECIMAL(28, 2)
           AS revenue_month_to_date,
       (sum(other.revenue) FILTER (today.full_date - other.full_date < 7))::DECIMAL(28, 2) AS revenue_7d,
       today.revenue / nullif(sum(other.revenue) FILTER (today.full_date - other.full_date = 7), 0) AS week_ratio
FROM kpi_daily AS today JOIN kpi_daily AS other ON other.taxi = today.taxi AND other.full_date <= today.full_date
GROUP BY today.taxi, today.full_date, today.revenue
