-- uses: project_financials
SELECT client_id,
       (row_number() OVER (client ORDER BY total_billing DESC, project_id))::INT AS place,
       project_id, project_name, total_billing,
       total_billing / nullif(sum(total_billing::DECIMAL(30, 2)) OVER client, 0)::DOUBLE
           AS billing_share
FROM project_financials
WHERE total_billing IS NOT NULL
WINDOW client AS (PARTITION BY client_id)
QUALIFY place <= 3
