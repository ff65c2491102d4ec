SELECT ip, is_bot AS verdict
FROM ip_labels
WHERE is_bot IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY reviewed_at DESC, is_bot DESC) = 1
