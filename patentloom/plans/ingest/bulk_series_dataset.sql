SELECT patent_id, inventor_id, location_id, nullif(left(patent_id, 2), '') AS series_code FROM patent_inventors
