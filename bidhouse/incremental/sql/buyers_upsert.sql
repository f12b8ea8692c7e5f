SELECT DISTINCT ON (id) id, name, username, email, delivered_on AS updated_on
FROM valid_buyers
ORDER BY delivered_on DESC NULLS LAST, record_id DESC, name DESC, username DESC, email DESC
