-- The age on the day as_of of someone born on date_of_birth.
CAST(
    year(as_of) - year(date_of_birth) + CASE
        WHEN date_of_birth <= as_of
            THEN -CAST(strftime(as_of, '%m%d') < strftime(date_of_birth, '%m%d') AS INT)
        ELSE CAST(strftime(date_of_birth, '%m%d') < strftime(as_of, '%m%d') AS INT)
    END AS SMALLINT
)
