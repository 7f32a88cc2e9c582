-- uses: merge_patches
SELECT
    uid,
    CASE
        WHEN origin IS NULL THEN 'no_profile'
        WHEN created_at IS NULL THEN 'no_account'
        WHEN differing <> '' THEN 'different'
        ELSE 'same'
    END AS status,
    if(status = 'different', differing, '') AS differences
FROM (
    SELECT uid, origin, created_at, concat_ws(',',
        if(translate(a.email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            <> translate(p.email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'email', NULL),
        if(a.first_name IS DISTINCT FROM p.first_name, 'first_name', NULL),
        if(a.last_name IS DISTINCT FROM p.last_name, 'last_name', NULL)
    ) AS differing
    FROM accounts a
    FULL JOIN merge_patches p USING (uid)
)
