-- The hotels that adopt_collected_links adds, without their new ids, which may be any unused ones.
-- uses: uncatalogued_links
SELECT link, id AS link_id
FROM uncatalogued_links
WHERE left(link, 255) NOT IN (SELECT left(h.link, 255) FROM hotels h WHERE h.link IS NOT NULL)
QUALIFY id = min(id) OVER (PARTITION BY left(link, 255))
