SELECT
    $month_parts,
    specialty_name,
    ifnull(sum(allowed_amount), 0)::DECIMAL(22, 2) AS total_allowed_amount
FROM ($facts) JOIN billing USING (encounter_id)
GROUP BY ALL
ORDER BY year, month_number, total_allowed_amount DESC, specialty_name
