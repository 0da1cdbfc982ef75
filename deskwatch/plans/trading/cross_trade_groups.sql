-- uses: fills
WITH RECURSIVE links AS (
    SELECT a.instance, b.instance AS partner
    FROM fills a JOIN fills b USING (market_type, code, happened, price, volume)
    WHERE a.instance <> b.instance AND least(a.side, b.side) = 'buy' AND greatest(a.side, b.side) = 'sell'
    GROUP BY ALL HAVING count(DISTINCT (market_type, code, happened, price, volume)) >= 3
), reach AS (
    SELECT instance, partner FROM links
    UNION SELECT reach.instance, links.partner FROM reach JOIN links ON links.instance = reach.partner
)
SELECT *
FROM (SELECT instance, count(*) AS partners FROM links GROUP BY instance)
JOIN (SELECT instance, min(partner) AS group_id, count(*) AS group_size FROM reach GROUP BY instance) USING (instance)
