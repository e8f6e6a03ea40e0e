-- uses: panel_cells
SELECT date, max(value) FILTER (series_no = 1) AS fund_1, max(value) FILTER (series_no = 2) AS fund_2,
       max(value) FILTER (series_no = 3) AS fund_3, max(value) FILTER (series_no = 4) AS fund_4,
       max(value) FILTER (series_no = 5) AS fund_5, max(value) FILTER (series_no = 6) AS nifty50,
       max(value) FILTER (series_no = 7) AS nifty100
FROM panel_cells
WHERE date IS NOT NULL
GROUP BY date
