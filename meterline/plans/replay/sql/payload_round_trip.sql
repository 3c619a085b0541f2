SELECT source_file, source_row, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
       if(COLUMNS('passenger|distance|ratecode')::VARCHAR LIKE '%nan', NULL,
           COLUMNS('passenger|distance|ratecode')),
       store_and_fwd_flag, pulocationid, dolocationid, payment_type,
       if(COLUMNS('_amount|extra|_tax|_surcharge|_fee')::VARCHAR LIKE '%nan', NULL,
           COLUMNS('_amount|extra|_tax|_surcharge|_fee'))
FROM trip_history
