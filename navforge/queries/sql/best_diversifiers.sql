-- uses: daily_returns
WITH pairs AS (
    SELECT own.amfi_code, other.amfi_code AS other_code, count(*) AS common_days,
           corr(own.daily_return, other.daily_return) AS correlation
    FROM daily_returns own JOIN daily_returns other ON own.date = other.date AND own.amfi_code <> other.amfi_code
    WHERE own.daily_return IS NOT NULL AND other.daily_return IS NOT NULL
    GROUP BY own.amfi_code, other.amfi_code
    HAVING common_days >= 252
       AND min(own.daily_return) < max(own.daily_return) AND min(other.daily_return) < max(other.daily_return)
)
SELECT amfi_code,
       (row_number() OVER (PARTITION BY amfi_code ORDER BY round(correlation, 9), other_code))::INTEGER AS place,
       other_code, common_days, correlation
FROM pairs
QUALIFY place <= 3
