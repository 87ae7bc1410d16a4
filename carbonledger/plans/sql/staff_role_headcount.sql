SELECT site_code, role, count(*) AS headcount FROM staff GROUP BY site_code, role
