-- uses: loans
SELECT loan_id, customer_id, primary_branch_id AS branch_id,
       COLUMNS('^loan_(type|purpose|status|amount)$'),
       COLUMNS('^loan_(.+_(balance|rate|months|amount|date|made|payments|fee|penalty))$') AS '\1',
       loan_officer_id, COLUMNS('^loan_(collateral|insurance|co_borrower)$') AS '\1'
FROM loans
