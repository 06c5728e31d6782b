-- uses: customers
SELECT count(*) AS total_cust, sum(if(risk_rating = 'High', 1, 0))::bigint AS high_risk,
       round(avg(credit_score)) AS avg_score,
       round(avg(aml_risk_score::decimal(30, 9) * 10)) / 10 AS avg_aml,
       sum(if(pep_status = 'PEP', 1, 0))::bigint AS pep_cnt,
       sum(if(pep_status = 'Former PEP', 1, 0))::bigint AS fmrpep_cnt,
       round(1000 * high_risk / total_cust) / 10 AS high_risk_pct
FROM customers
