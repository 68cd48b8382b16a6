-- Each change once per seq; allowed only when a known actor owns the row before and after the change.
SELECT DISTINCT seq, op, actor_id,
       actor_id IS NOT NULL
       AND (old IS NULL OR coalesce(old.user_id = actor_id, false))
       AND (new IS NULL OR coalesce(new.user_id = actor_id, false)) AS allowed
FROM ledger_changes
