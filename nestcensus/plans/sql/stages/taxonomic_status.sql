-- uses: union_candidates
SELECT response_id, usagekey, lower(status) AS taxonomicStatus FROM union_candidates
