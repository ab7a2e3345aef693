SELECT r_score, f_score, m_score, count(*) AS customer_count, sum(monetary) AS total_monetary,
       avg(recency) AS avg_recency, avg(frequency) AS avg_frequency
FROM ($customer_rfm)
GROUP BY ALL
