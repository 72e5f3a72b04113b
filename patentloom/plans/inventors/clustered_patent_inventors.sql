-- uses: enriched_patent_inventors
SELECT * FROM enriched_patent_inventors
