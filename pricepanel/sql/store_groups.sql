SELECT shop_id, channel, country || ':' || shop_type AS store_group FROM shops
