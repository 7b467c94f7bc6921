WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS everything,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS loss
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(everything) AS turns_sha256, length(loss) AS loss_chars,
    sha256(loss) AS loss_sha256,
    -- Three markers take the place of two line breaks, and each control string gains a backslash.
    length(everything) + n_turns * (length('<|start|><|text|><|end|>') - 2)
        + len(regexp_extract_all(everything, '[<\[]\\*(\||/?s>|/?INST\]|/?SYS>>)')) AS formatted_chars
FROM joined
