SELECT date, market_id, session_id, item.item_name, item.item_category
FROM (SELECT *, unnest(if(len(items) > 0, items, [NULL])) AS item FROM hits)
WHERE table_suffix BETWEEN '20250501' AND '20260131' AND event_name = 'view_item'
