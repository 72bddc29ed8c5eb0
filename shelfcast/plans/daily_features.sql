-- The daily feature table in Spark SQL, for backfills and for teams that keep their own version of the query.
-- Parameters: source (the sales table), as_of (the last sale day), lookback_days and loaded_before.

FROM IDENTIFIER(:source)
|> WHERE sale_date >= date_sub(:as_of, :lookback_days)
     AND sale_date < date_add(:as_of, 1)
     AND loaded_at < CAST(:loaded_before AS TIMESTAMP_NTZ)

-- One row per series and day, before any window, so that a busy series costs no more than a quiet one.
|> AGGREGATE sum(units_sold) AS units, avg(unit_price) AS avg_price, sum(promo_flag) AS promo_touches
   GROUP BY store_id, sku_id, to_date(sale_date) AS ds

-- Lags and means count rows, not calendar days.
|> EXTEND lag(units, 1) OVER (PARTITION BY store_id, sku_id ORDER BY ds) AS units_lag_1,
          lag(units, 7) OVER (PARTITION BY store_id, sku_id ORDER BY ds) AS units_lag_7,
          lag(units, 14) OVER (PARTITION BY store_id, sku_id ORDER BY ds) AS units_lag_14,
          lag(units, 28) OVER (PARTITION BY store_id, sku_id ORDER BY ds) AS units_lag_28,
          avg(units) OVER (PARTITION BY store_id, sku_id ORDER BY ds
                           ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS units_ma_7,
          avg(units) OVER (PARTITION BY store_id, sku_id ORDER BY ds
                           ROWS BETWEEN 27 PRECEDING AND 1 PRECEDING) AS units_ma_28
|> WHERE units_lag_28 IS NOT NULL

-- Weeks start on Sunday and run from 0; Spark's own weekofyear is the ISO week.
|> EXTEND dayofweek(ds) AS dow,
          CAST((dayofyear(ds) + 7 - dayofweek(ds)) DIV 7 AS INT) AS week_of_year,
          month(ds) AS month_of_year,
          CAST(dayofweek(ds) IN (1, 7) AS INT) AS is_weekend
