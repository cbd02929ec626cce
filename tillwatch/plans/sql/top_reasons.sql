SELECT row_number() OVER (ORDER BY count(*) DESC, reason_code) AS rank, reason_code, count(*) AS orders
FROM reason_evidence
GROUP BY reason_code
QUALIFY rank <= 6
