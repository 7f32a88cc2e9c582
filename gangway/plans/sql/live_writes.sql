-- Each write that names a profile, once, and whether no later 'set' has cleared it.
SELECT *, seq >= coalesce(max(seq) FILTER (op = 'set') OVER (PARTITION BY uid), seq) AS live
FROM (SELECT DISTINCT * FROM profile_writes WHERE uid <> '')
