-- Staging columns: table, column, position, Spark SQL type, required.
SELECT * FROM (VALUES
  ('stg_customers_dataset', 'customer_id', 1, 'string', TRUE),
  ('stg_customers_dataset', 'customer_unique_id', 2, 'string', FALSE),
  ('stg_customers_dataset', 'customer_zip_code_prefix', 3, 'bigint', FALSE),
  ('stg_customers_dataset', 'customer_city', 4, 'string', FALSE),
  ('stg_customers_dataset', 'customer_state', 5, 'string', FALSE),
  ('stg_geolocation_dataset', 'geolocation_zip_code_prefix', 1, 'bigint', TRUE),
  ('stg_geolocation_dataset', 'geolocation_lat', 2, 'double', FALSE),
  ('stg_geolocation_dataset', 'geolocation_lng', 3, 'double', FALSE),
  ('stg_geolocation_dataset', 'geolocation_city', 4, 'string', FALSE),
  ('stg_geolocation_dataset', 'geolocation_state', 5, 'string', FALSE),
  ('stg_orders_dataset', 'order_id', 1, 'string', TRUE),
  ('stg_orders_dataset', 'customer_id', 2, 'string', TRUE),
  ('stg_orders_dataset', 'order_status', 3, 'string', FALSE),
  ('stg_orders_dataset', 'order_purchase_timestamp', 4, 'timestamp', FALSE),
  ('stg_orders_dataset', 'order_approved_at', 5, 'timestamp', FALSE),
  ('stg_orders_dataset', 'order_delivered_carrier_date', 6, 'timestamp', FALSE),
  ('stg_orders_dataset', 'order_delivered_customer_date', 7, 'timestamp', FALSE),
  ('stg_orders_dataset', 'order_estimated_delivery_date', 8, 'timestamp', FALSE),
  ('stg_order_items_dataset', 'order_id', 1, 'string', TRUE),
  ('stg_order_items_dataset', 'order_item_id', 2, 'bigint', TRUE),
  ('stg_order_items_dataset', 'product_id', 3, 'string', TRUE),
  ('stg_order_items_dataset', 'seller_id', 4, 'string', TRUE),
  ('stg_order_items_dataset', 'shipping_limit_date', 5, 'timestamp', FALSE),
  ('stg_order_items_dataset', 'price', 6, 'double', FALSE),
  ('stg_order_items_dataset', 'freight_value', 7, 'double', FALSE),
  ('stg_order_payments_dataset', 'order_id', 1, 'string', TRUE),
  ('stg_order_payments_dataset', 'payment_sequential', 2, 'bigint', FALSE),
  ('stg_order_payments_dataset', 'payment_type', 3, 'string', FALSE),
  ('stg_order_payments_dataset', 'payment_installments', 4, 'bigint', FALSE),
  ('stg_order_payments_dataset', 'payment_value', 5, 'double', FALSE),
  ('stg_order_reviews_dataset', 'review_id', 1, 'string', TRUE),
  ('stg_order_reviews_dataset', 'order_id', 2, 'string', TRUE),
  ('stg_order_reviews_dataset', 'review_score', 3, 'bigint', FALSE),
  ('stg_order_reviews_dataset', 'review_creation_date', 4, 'timestamp', FALSE),
  ('stg_order_reviews_dataset', 'review_answer_timestamp', 5, 'timestamp', FALSE),
  ('stg_products_dataset', 'product_id', 1, 'string', TRUE),
  ('stg_products_dataset', 'product_category_name', 2, 'string', FALSE),
  ('stg_products_dataset', 'product_name_lenght', 3, 'bigint', FALSE),
  ('stg_products_dataset', 'product_description_lenght', 4, 'bigint', FALSE),
  ('stg_products_dataset', 'product_photos_qty', 5, 'bigint', FALSE),
  ('stg_products_dataset', 'product_weight_g', 6, 'double', FALSE),
  ('stg_products_dataset', 'product_length_cm', 7, 'double', FALSE),
  ('stg_products_dataset', 'product_height_cm', 8, 'double', FALSE),
  ('stg_products_dataset', 'product_width_cm', 9, 'double', FALSE),
  ('stg_sellers_dataset', 'seller_id', 1, 'string', TRUE),
  ('stg_sellers_dataset', 'seller_zip_code_prefix', 2, 'bigint', FALSE),
  ('stg_sellers_dataset', 'seller_city', 3, 'string', FALSE),
  ('stg_sellers_dataset', 'seller_state', 4, 'string', FALSE),
  ('stg_product_category_name_translation_dataset', 'product_category_name', 1, 'string', TRUE),
  ('stg_product_category_name_translation_dataset', 'product_category_name_english', 2, 'string', FALSE)
) AS s(table_name, column_name, position, data_type, required)
