-- uses: replay_writes
SELECT uid, last_seq, r.* EXCLUDE (uid)
FROM replay_writes r
JOIN nested_profiles USING (uid)
