WITH RECURSIVE links AS (
    SELECT one.account, other.account AS neighbour
    FROM account_identifiers AS one JOIN account_identifiers AS other USING (email)
    UNION
    SELECT one.account, other.account
    FROM account_identifiers AS one JOIN account_identifiers AS other USING (username)
),
reachable(account, member) AS (
    SELECT account, account FROM account_identifiers
    UNION
    SELECT reachable.account, neighbour FROM reachable JOIN links ON links.account = member
)
SELECT account, min(member) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
