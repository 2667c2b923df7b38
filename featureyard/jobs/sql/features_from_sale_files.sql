-- uses: build_housing_features merge_sale_files
SELECT merged.line_no, features.* EXCLUDE (row_id)
FROM build_housing_features features JOIN merge_sale_files merged USING (row_id)
