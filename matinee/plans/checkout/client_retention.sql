WITH invoices AS (
    SELECT person_id, total, invoice_date,
           date_trunc('month', min(invoice_date) OVER (PARTITION BY person_id))::DATE AS cohort_month
    FROM booked_invoice
    WHERE person_id IS NOT NULL AND invoice_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT person_id) AS cohort_size FROM invoices GROUP BY cohort_month
), months AS (
    SELECT cohort_month, date_diff('month', cohort_month, invoice_date)::INT AS months_since,
           count(DISTINCT person_id) AS active_clients, coalesce(sum(total), 0)::BIGINT AS revenue
    FROM invoices
    GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, active_clients,
       active_clients / cohort_size AS retention, revenue,
       (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::BIGINT AS revenue_so_far
FROM months JOIN cohorts USING (cohort_month)
