SELECT * FROM broods ANTI JOIN brood_updates USING (broodid)
UNION ALL
SELECT * EXCLUDE (update_id, op, changed_at) FROM brood_updates
QUALIFY row_number() OVER (PARTITION BY broodid ORDER BY changed_at DESC, update_id DESC) = 1
    AND op <> 'delete'
