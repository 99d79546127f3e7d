SELECT page_location, pdp_brand, category_lookup, master_category, page_type
FROM page_labels
