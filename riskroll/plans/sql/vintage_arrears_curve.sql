WITH starts AS (
    SELECT SK_ID_BUREAU, min(MONTHS_BALANCE) AS first_month, max(MONTHS_BALANCE) - min(MONTHS_BALANCE) AS last_age
    FROM bureau_balance GROUP BY 1
), loans AS (
    SELECT DISTINCT SK_ID_BUREAU, CAST(floor(-DAYS_CREDIT / 365) AS INT) AS vintage, first_month, last_age
    FROM bureau JOIN starts USING (SK_ID_BUREAU)
), months AS (
    SELECT vintage, SK_ID_BUREAU, first_month, unnest(range(0, last_age + 1)) AS age FROM loans
), states AS (
    SELECT m.vintage, m.age, m.SK_ID_BUREAU, max(CASE WHEN b.STATUS IN ('1', '2', '3', '4', '5') THEN 1 ELSE 0 END) AS ever
    FROM months m JOIN bureau_balance b ON b.SK_ID_BUREAU = m.SK_ID_BUREAU AND b.MONTHS_BALANCE <= m.first_month + m.age
    GROUP BY ALL
)
SELECT vintage, CAST(age AS INT) AS age, count(*) AS n_loans, CAST(sum(ever) AS BIGINT) AS n_ever, sum(ever) / count(*) AS share_ever
FROM states GROUP BY ALL
