-- The file names of each kind of report, in order of precedence.
SELECT *
FROM (
    VALUES
        ('monthly', 1, '*upi*Monthly*.xlsx'),
        ('systems', 1, 'PSI*.XLSX'),
        ('systems', 2, 'PSI*.xlsx'),
        ('systems', 3, 'PAYMENTSYSTEM*.XLSX'),
        ('systems', 4, 'PAYMENTSYSTEM*.xlsx')
) AS patterns (kind, pattern_rank, pattern)
