WITH compared AS (
    SELECT trip_id, source_file, source_row, concat_ws(',',
        if(r.airport_fee IS DISTINCT FROM h.airport_fee, 'airport_fee', NULL),
        if(r.cbd_congestion_fee IS DISTINCT FROM h.cbd_congestion_fee, 'cbd_congestion_fee', NULL),
        if(r.congestion_surcharge IS DISTINCT FROM h.congestion_surcharge, 'congestion_surcharge',
            NULL),
        if(r.dolocationid IS DISTINCT FROM h.dolocationid, 'dolocationid', NULL),
        if(r.dropoff_ts IS DISTINCT FROM h.tpep_dropoff_datetime, 'dropoff_ts', NULL),
        if(r.extra IS DISTINCT FROM h.extra, 'extra', NULL),
        if(r.fare_amount IS DISTINCT FROM h.fare_amount, 'fare_amount', NULL),
        if(r.improvement_surcharge IS DISTINCT FROM h.improvement_surcharge,
            'improvement_surcharge', NULL),
        if(r.mta_tax IS DISTINCT FROM h.mta_tax, 'mta_tax', NULL),
        if(r.passenger_count IS DISTINCT FROM h.passenger_count, 'passenger_count', NULL),
        if(r.payment_type IS DISTINCT FROM h.payment_type, 'payment_type', NULL),
        if(r.pickup_ts IS DISTINCT FROM h.tpep_pickup_datetime, 'pickup_ts', NULL),
        if(r.pulocationid IS DISTINCT FROM h.pulocationid, 'pulocationid', NULL),
        if(r.ratecodeid IS DISTINCT FROM h.ratecodeid, 'ratecodeid', NULL),
        if(r.store_and_fwd_flag IS DISTINCT FROM h.store_and_fwd_flag, 'store_and_fwd_flag', NULL),
        if(r.tip_amount IS DISTINCT FROM h.tip_amount, 'tip_amount', NULL),
        if(r.tolls_amount IS DISTINCT FROM h.tolls_amount, 'tolls_amount', NULL),
        if(r.total_amount IS DISTINCT FROM h.total_amount, 'total_amount', NULL),
        if(r.trip_distance IS DISTINCT FROM h.trip_distance, 'trip_distance', NULL),
        if(r.vendorid IS DISTINCT FROM h.vendorid, 'vendorid', NULL)
    ) AS differing_columns
    FROM $numbered_history AS h JOIN $judged_rows AS r USING (trip_id)
    WHERE is_first
)
SELECT * FROM compared WHERE differing_columns != ''
