WITH months AS (
    SELECT SK_ID_BUREAU, MONTHS_BALANCE AS m,
           coalesce(max(STATUS) FILTER (STATUS IN ('0', '1', '2', '3', '4', '5')),
                    max('C') FILTER (upper(STATUS) = 'C'), max('X') FILTER (upper(STATUS) = 'X')) AS state
    FROM bureau_balance GROUP BY ALL
), moves AS (
    SELECT a.state AS from_state, b.state AS to_state, count(*) AS n_moves
    FROM months a JOIN months b ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.m = a.m + 1
    WHERE a.state IS NOT NULL AND b.state IS NOT NULL GROUP BY ALL
)
SELECT from_state, to_state, n_moves, n_moves / sum(n_moves) OVER (PARTITION BY from_state) AS share FROM moves
