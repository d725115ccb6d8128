-- uses: conformed_opportunity_changes
SELECT * EXCLUDE (delivery_no) FROM conformed_opportunity_changes
