-- Mean distance in km from sellers to their customers on a sphere, and mean delivery days.
WITH points AS (
    SELECT geolocation_zip_code_prefix AS zip, radians(avg(CAST(geolocation_lat AS DOUBLE))) AS lat, radians(avg(CAST(geolocation_lng AS DOUBLE))) AS lng
    FROM geolocation WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -28 GROUP BY zip
), units AS (
    SELECT DISTINCT seller_id, order_id, epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS us,
           c.lat AS lat1, c.lng AS lng1, s.lat AS lat2, s.lng AS lng2
    FROM order_items JOIN shop_orders USING (order_id) JOIN customers USING (customer_id) JOIN sellers USING (seller_id)
    JOIN points c ON c.zip = customer_zip_code_prefix JOIN points s ON s.zip = seller_zip_code_prefix
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
)
SELECT seller_id, count(*) AS orders,
       avg(2 * 6371.0 * asin(sqrt(sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * sin((lng2 - lng1) / 2) ** 2))) AS avg_distance_km,
       sum(us) / count(*) / 86400e6 AS avg_delivery_days
FROM units GROUP BY seller_id
