-- uses: cards
SELECT card_type, card_status, count(*) AS cards,
       count(*) FILTER (card_current_balance > card_credit_limit) AS over_limit_cards,
       sum(card_credit_limit) AS total_limit, sum(card_current_balance) AS total_balance,
       weighted_avg(if(card_credit_limit > 0, card_current_balance / card_credit_limit, NULL),
                    card_credit_limit) AS utilization
FROM cards
GROUP BY card_type, card_status
