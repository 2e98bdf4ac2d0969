"""What the jobs in ``trends`` return, as DuckDB statements."""

from lexicount.plans.rankings_sql import kept_words_cte

TRENDING_WORDS_PER_DAY_SQL = kept_words_cte() + """,
day_words AS (SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, word, count(*) AS cnt
              FROM kept WHERE written_at IS NOT NULL GROUP BY ALL),
days AS (SELECT day, sum(cnt) AS n FROM day_words GROUP BY day),
weeks AS (SELECT a.day, any_value(a.n) AS n, sum(b.n) AS m
          FROM days a JOIN days b ON b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY a.day),
sides AS (SELECT a.day, a.word, any_value(a.cnt) AS a, coalesce(sum(b.cnt), 0) AS b
          FROM day_words a LEFT JOIN day_words b ON b.word = a.word AND b.day BETWEEN a.day - 7 AND a.day - 1
          GROUP BY a.day, a.word),
scored AS (SELECT day, word, a, b, 2 * (a * ln(a / (n * (a + b) / (n + m)))
                  + CASE WHEN b > 0 THEN b * ln(b / (m * (a + b) / (n + m))) ELSE 0 END) AS score
           FROM sides JOIN weeks USING (day) WHERE a / n > b / m)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY round(score, 7) DESC, a DESC, word)::BIGINT AS rank,
       word, a::BIGINT AS cnt, b::BIGINT AS cnt_before, score
FROM scored QUALIFY rank <= 10
"""
