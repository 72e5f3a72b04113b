-- Locations with the leading zeros of their FIPS codes restored.
SELECT location_id, country, repeat('0', 2 - length(state_fips)) || state_fips AS state_fips,
    repeat('0', 5 - length(county_fips)) || county_fips AS county_fips
FROM locations
