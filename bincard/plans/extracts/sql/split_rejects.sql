SELECT *, CASE WHEN moved_at IS NULL THEN 'no_moved_at' WHEN model IS NULL THEN 'no_model'
               WHEN pallet_no IS NULL THEN 'no_pallet_no' WHEN qty IS NULL THEN 'no_qty'
               WHEN direction IS NULL OR trim(direction, ' ') NOT IN ('IN', 'OUT')
                   THEN 'bad_direction' END AS reason
FROM assortments WHERE reason IS NOT NULL
