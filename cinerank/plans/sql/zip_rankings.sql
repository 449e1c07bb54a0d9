WITH
-- include: _titles
SELECT coalesce(l.rank, n.rank) AS rank, l.title AS low_title, l.avg AS low_avg, n.title AS niche_title, n.avg AS niche_avg
FROM low l FULL OUTER JOIN niche n ON l.rank = n.rank
