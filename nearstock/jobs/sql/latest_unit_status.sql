SELECT * FROM fulfilment_unit
QUALIFY row_number() OVER (
    PARTITION BY unit_id
    ORDER BY loaded_at DESC, coalesce(unit_status, 'reserved') = 'reserved', order_item_id, shipment_id, product_key,
             seller_key, geo_key, reserve_date_key, fc, service_profile, movement_type, new_movement_type,
             unit_status) = 1
