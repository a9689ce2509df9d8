-- The six tracked systems, with the label of each in indicator sheets.
SELECT *
FROM (
    VALUES
        (1, 'UPI', 'Retail', '2.6 UPI @'),
        (2, 'IMPS', 'Retail', '2.3 IMPS'),
        (3, 'NEFT', 'Retail', '2.5 NEFT'),
        (4, 'RTGS', 'Large Value', '1.1 Customer Transactions'),
        (5, 'Credit_Card', 'Card', '4.1.1 PoS based $'),
        (6, 'Debit_Card', 'Card', '4.2.1 PoS based $')
) AS systems (system_id, payment_system, system_category, label)
