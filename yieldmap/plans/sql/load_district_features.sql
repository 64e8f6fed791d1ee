WITH features AS (SELECT *, flatten(flatten(polygons)) AS vertices FROM district_features)
SELECT file_name, feature_no::INT AS feature_no,
       feature ->> '$.properties.code' AS code,
       feature ->> '$.properties.name' AS district_name,
       try_cast(feature ->> '$.properties.households' AS BIGINT) AS households,
       geometry_type,
       coalesce(len(polygons), 0)::INT AS polygon_count,
       coalesce(len(flatten(polygons)), 0)::INT AS ring_count,
       coalesce(len(vertices), 0)::INT AS vertex_count,
       list_min([v[1] FOR v IN vertices]) AS min_lon, list_max([v[1] FOR v IN vertices]) AS max_lon,
       list_min([v[2] FOR v IN vertices]) AS min_lat, list_max([v[2] FOR v IN vertices]) AS max_lat
FROM features
