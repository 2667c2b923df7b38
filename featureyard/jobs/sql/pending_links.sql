-- uses: collect_listing_links stored_sales
SELECT listing_path FROM collect_listing_links ANTI JOIN stored_sales USING (listing_path)
