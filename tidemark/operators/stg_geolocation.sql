SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
       lower(trim(geolocation_city, ' ')) AS geolocation_city, lower(trim(geolocation_state, ' ')) AS geolocation_state
FROM geolocation
