SELECT * FROM assortments WHERE strftime(moved_at, '%Y%m') = '202403'
