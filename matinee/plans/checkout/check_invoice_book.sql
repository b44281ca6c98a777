WITH lines AS (
    SELECT l.invoice_id, r.menu_id, l.dish_id, l.quantity, l.quantity::HUGEINT * e.price AS amount
    FROM booked_line l
    LEFT JOIN lookup_entry r ON r.kind = 'restaurant' AND r.entry_id = l.restaurant_id
    LEFT JOIN menu_entry e ON e.kind = 'dish' AND e.menu_id = r.menu_id AND e.item_id = l.dish_id
), sales AS (
    SELECT DISTINCT * FROM stock_movement WHERE reason = 'sale'
), invoices AS (
    SELECT h.invoice_id, h.total, count(l.invoice_id) - count(amount) AS unpriced,
           coalesce(sum(amount), 0) AS amount
    FROM booked_invoice h LEFT JOIN lines l ON l.invoice_id = h.invoice_id
    GROUP BY h.invoice_id, h.total
), portions(invoice_id, menu_id, dish_id, billed, drawn) AS (
    SELECT invoice_id, menu_id, dish_id, coalesce(quantity, 0), 0 FROM lines
    UNION ALL SELECT invoice_id, menu_id, dish_id, 0, coalesce(-units, 0) FROM sales
), findings(invoice_id, problem, menu_id, dish_id, expected, actual) AS (
    SELECT invoice_id, 'wrong_stock', menu_id, dish_id, sum(billed), sum(drawn)
    FROM portions SEMI JOIN booked_invoice USING (invoice_id)
    WHERE menu_id IS NOT NULL AND dish_id IS NOT NULL
    GROUP BY invoice_id, menu_id, dish_id
    HAVING sum(billed) <> sum(drawn)
    UNION ALL
    SELECT invoice_id, 'no_header', NULL, NULL, 0, count(*)
    FROM portions ANTI JOIN booked_invoice USING (invoice_id)
    GROUP BY invoice_id
    UNION ALL
    SELECT invoice_id, 'unpriced', NULL, NULL, 0, unpriced FROM invoices WHERE unpriced > 0
    UNION ALL
    SELECT invoice_id, 'wrong_total', NULL, NULL, amount, total
    FROM invoices
    WHERE unpriced = 0 AND total IS DISTINCT FROM amount
)
SELECT invoice_id, problem, menu_id, dish_id, expected::BIGINT AS expected, actual::BIGINT AS actual
FROM findings
