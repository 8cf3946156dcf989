-- The encounters after each one's latest usable change.
SELECT
    * EXCLUDE (change_type, changed_at)
    REPLACE (if(change_id IS NOT NULL AND length(encounter_type) > 50, NULL, encounter_type)
        AS encounter_type)
FROM (
    FROM (
        FROM encounters
        UNION ALL BY NAME
        FROM encounter_changes
        WHERE encounter_id IS NOT NULL AND changed_at IS NOT NULL
            AND change_type IN ('insert', 'update', 'delete')
    )
    QUALIFY row_number() OVER (
        PARTITION BY encounter_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
    ) = 1
)
WHERE change_type IS DISTINCT FROM 'delete'
