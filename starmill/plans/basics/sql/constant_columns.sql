SELECT *, 0::DOUBLE AS airport_fee, 'GREEN' AS taxi FROM raw_green
