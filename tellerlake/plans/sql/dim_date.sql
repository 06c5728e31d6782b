-- uses: accounts, transactions, loans
SELECT calendar_date, year(calendar_date)::int AS year, quarter(calendar_date)::int AS quarter,
       month(calendar_date)::int AS month, day(calendar_date)::int AS day,
       isodow(calendar_date)::int AS weekday
FROM (
    SELECT unnest(generate_series(min(dated), max(dated), INTERVAL 1 DAY))::date AS calendar_date
    FROM (SELECT account_opened_date AS dated FROM accounts
          UNION ALL SELECT transaction_date FROM transactions
          UNION ALL SELECT loan_disbursement_date FROM loans)
)
