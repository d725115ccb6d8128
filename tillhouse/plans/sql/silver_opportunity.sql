-- uses: conformed_opportunity_changes
SELECT * EXCLUDE (delivery_no)
FROM conformed_opportunity_changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_modified_date DESC, delivery_no DESC) = 1
