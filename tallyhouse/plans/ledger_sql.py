"""DuckDB SQL equivalents of the ledger queries that do not require replaying balances."""

_CALLS = """
    charters AS (
        SELECT DISTINCT company_id, lower(sender) AS founder, charter.company_name, charter.uri,
               list_transform(charter.board_members, lambda member: lower(member)) AS board,
               charter.origin_token_count, lower(charter.system_address) AS system_address
        FROM ledger_calls WHERE seq = 0 AND call_name = 'deploy'),
    calls AS (
        SELECT *, coalesce(sender = founder, false) AS is_founder,
               coalesce(list_contains(board, sender), false) AS is_board_member,
               if(call_name = 'issue', origin_token_count, amount) AS quantity
        FROM (SELECT DISTINCT company_id, seq, call_name, lower(sender) AS sender, proposal_no, token_no,
                     lower(from_address) AS from_address, lower(to_address) AS to_address, amount
              FROM ledger_calls)
        LEFT JOIN charters USING (company_id)),
    proposals AS (
        SELECT company_id, row_number() OVER (PARTITION BY company_id ORDER BY seq) AS proposal_no,
               sender AS proposer, seq AS proposed_seq
        FROM calls WHERE call_name = 'propose' AND is_board_member),
    votes AS (
        SELECT company_id, proposal_no, sender AS voter, min(seq) AS vote_seq, count(*) - 1 AS repeat_attempts
        FROM calls WHERE call_name = 'confirm' AND is_board_member AND proposal_no >= 0 GROUP BY ALL)
"""


def _tally_sql(alias: str, seq: str) -> str:
    """Return SQL for the vote count of the proposal referenced by ``alias``, as of call ``seq`` (inclusive).

    The outer query must left join proposals as ``p``, since the proposal may never have been created.
    """
    return f"""(SELECT count(*) FROM votes
                WHERE votes.company_id = {alias}.company_id AND votes.proposal_no = {alias}.proposal_no
                  AND votes.vote_seq <= {seq} AND votes.vote_seq > if(p.proposed_seq < {seq}, p.proposed_seq, 0))"""


CALL_PERMISSIONS = f"""
    WITH {_CALLS}
    SELECT company_id, seq, call_name, sender, is_founder, is_board_member,
           CASE WHEN call_name IN ('propose', 'confirm') THEN is_board_member
                WHEN call_name IN ('issue', 'reissue') THEN is_founder AND is_board_member
                WHEN call_name IN ('transfer', 'redeem') THEN is_founder
                ELSE call_name IN ('direct_transfer', 'set_approval') AND founder IS NOT NULL END AS permitted
    FROM calls WHERE seq > 0
"""

FIRST_VOTES = f"""
    WITH {_CALLS}
    SELECT company_id, proposal_no, voter, vote_seq,
           row_number() OVER (PARTITION BY company_id, proposal_no ORDER BY vote_seq)::INT AS vote_no,
           repeat_attempts
    FROM votes
"""

VOTE_TALLIES = f"""
    WITH {_CALLS}
    SELECT *, tally = board_size AS unanimous
    FROM (SELECT company_id, proposal_no, voter, v.vote_seq, coalesce(v.vote_seq < proposed_seq, true) AS is_early,
                 {_tally_sql("v", "v.vote_seq")}::INT AS tally, len(board)::INT AS board_size
          FROM votes v JOIN charters USING (company_id) LEFT JOIN proposals p USING (company_id, proposal_no))
"""

PROPOSAL_REGISTER = f"""
    WITH {_CALLS}
    SELECT company_id, proposal_no, proposer, proposed_seq,
           count(*) FILTER (vote_seq > proposed_seq)::INT AS votes,
           count(*) FILTER (vote_seq < proposed_seq)::INT AS early_votes, len(board)::INT AS board_size,
           (list(vote_seq ORDER BY vote_seq) FILTER (vote_seq > proposed_seq))[len(board)] AS unanimous_seq
    FROM proposals JOIN charters USING (company_id) LEFT JOIN votes USING (company_id, proposal_no)
    GROUP BY company_id, proposal_no, proposer, proposed_seq, board
"""

ISSUANCES = f"""
    WITH {_CALLS}
    SELECT company_id, seq, row_number() OVER (PARTITION BY company_id ORDER BY seq) AS issue_no, call_name,
           proposal_no, token_no, system_address AS recipient, quantity AS minted,
           row_number() OVER (PARTITION BY company_id, proposal_no ORDER BY seq) > 1 AS reused_proposal
    FROM calls c LEFT JOIN proposals p USING (company_id, proposal_no)
    WHERE call_name IN ('issue', 'reissue') AND is_founder AND is_board_member AND token_no >= 0
      AND quantity >= 0 AND system_address != '0x' || repeat('0', 40) AND {_tally_sql("c", "c.seq")} = len(board)
"""

POSTINGS = f"""
    WITH {_CALLS},
    moves AS (
        SELECT *, if(call_name IN ('issue', 'reissue'), system_address, to_address) AS recipient FROM calls
        WHERE token_no IS NOT NULL AND quantity IS NOT NULL
          AND CASE WHEN call_name IN ('issue', 'reissue') THEN system_address IS NOT NULL
                   WHEN call_name IN ('transfer', 'direct_transfer') THEN (from_address || to_address) IS NOT NULL
                   WHEN call_name = 'redeem' THEN from_address IS NOT NULL END),
    entries AS (
        SELECT company_id, seq, 'debit' AS side, call_name, token_no, from_address AS holder, -quantity AS delta
        FROM moves WHERE call_name NOT IN ('issue', 'reissue')
        UNION ALL
        SELECT company_id, seq, 'credit', call_name, token_no, recipient, quantity
        FROM moves WHERE call_name != 'redeem')
    SELECT *, sum(delta) OVER (PARTITION BY company_id, token_no, holder ORDER BY seq, side DESC) AS balance
    FROM entries
"""

TOKEN_METADATA = f"""
    WITH {_CALLS},
    tokens AS (
        SELECT DISTINCT company_id, token_no, company_name, replace(uri, '{{id}}', printf('%064x', token_no)) AS uri
        FROM calls WHERE call_name IN ('issue', 'reissue') AND token_no >= 0 AND founder IS NOT NULL),
    files AS (
        SELECT path AS uri, file_id, if(json_valid(body), body, 'null') AS document
        FROM landed_files WHERE feed = 'token' QUALIFY file_id = max(file_id) OVER (PARTITION BY path))
    SELECT tokens.*, file_id, document ->> 'name' AS name, document ->> 'description' AS description,
           document ->> 'external_url' AS external_url, document ->> 'image' AS image
    FROM tokens LEFT JOIN files USING (uri)
"""
