-- Settlement Table A2 national mean scores per organisation, year and cohort.
-- follows: settlement
select aco_id, performance_year, enrollment_type, cms_hcc_national_mean_by1, cms_hcc_national_mean_by2, cms_hcc_national_mean_by3, cms_hcc_national_mean_py, demographic_national_mean_by1, demographic_national_mean_by2, demographic_national_mean_by3, demographic_national_mean_py from renormalization
