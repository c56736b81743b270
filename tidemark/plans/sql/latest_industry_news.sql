WITH l AS (
  SELECT industry, arg_max(struct_pack(news := news, ts := ts, seq := seq), seq) AS r
  FROM industry_news WHERE industry IS NOT NULL GROUP BY industry
)
SELECT industry, r.news AS news, r.ts AS ts, r.seq AS seq FROM l WHERE r.news IS NOT NULL
