-- uses: load_flower_features
SELECT * FROM load_flower_features
